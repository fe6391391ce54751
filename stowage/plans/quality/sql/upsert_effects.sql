WITH sent AS (
    SELECT batch_no, idagency, order_no, modified_at,
           struct_pack(ndclientdms, vin, order_date, order_status, total, modified_at) AS content
    FROM dms_services
    QUALIFY row_number() OVER (PARTITION BY batch_no, idagency, order_no ORDER BY seq DESC) = 1
), compared AS (
    SELECT batch_no, idagency, lag(batch_no) OVER history IS NULL AS is_new,
           content IS DISTINCT FROM lag(content) OVER history AS differs,
           modified_at < lag(modified_at) OVER history AS is_older
    FROM sent WINDOW history AS (PARTITION BY idagency, order_no ORDER BY batch_no)
)
SELECT batch_no, idagency, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new AND differs) AS updated,
       count(*) FILTER (NOT is_new AND NOT differs) AS unchanged,
       count(*) FILTER (is_older) AS regressed
FROM compared GROUP BY ALL
