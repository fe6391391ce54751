"""SQL predicates that classify run log and request log rows. Event types must match exactly."""

IS_SUCCESS = "event_type = 'ok'"
IS_ERROR = "event_type = 'error'"
IS_RUN = "event_type IN ('ok', 'error')"
IS_PENDING_ERROR = f"{IS_ERROR} AND is_acknowledged = 0"
HAS_TASK_ID = "config_id != ''"

IS_HTTP_ERROR = "status_code >= 400"
IS_SERVER_ERROR = "status_code >= 500"
IS_AUTH_FAILURE = "status_code IN (401, 403)"
