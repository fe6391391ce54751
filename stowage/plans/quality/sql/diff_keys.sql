WITH earlier AS (
    SELECT idagency, ndclientdms, vin FROM dms_services WHERE batch_no <= 1
    QUALIFY row_number() OVER (PARTITION BY idagency, order_no ORDER BY batch_no DESC, seq DESC) = 1
), later AS (
    SELECT idagency, ndclientdms, vin FROM dms_services
    QUALIFY row_number() OVER (PARTITION BY idagency, order_no ORDER BY batch_no DESC, seq DESC) = 1
)
SELECT *, 'added' AS change_type FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
