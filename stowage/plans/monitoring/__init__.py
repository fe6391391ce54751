"""Reports over the run log (`client_events`) and the request log (`activity_log`)."""
