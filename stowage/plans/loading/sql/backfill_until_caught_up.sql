WITH RECURSIVE stamped AS (
    SELECT idagency, order_no, modified_at,
           row_number() OVER by_time AS place, count(*) OVER by_time AS through,
           count(*) OVER (PARTITION BY idagency) AS total
    FROM dms_services WHERE modified_at IS NOT NULL
    WINDOW by_time AS (PARTITION BY idagency ORDER BY modified_at)
), steps AS (
    SELECT DISTINCT idagency, 0 AS round_no, 0::BIGINT AS rows_extracted,
           NULL::TIMESTAMP AS watermark, 0::BIGINT AS taken
    FROM stamped
    UNION ALL
    SELECT s.idagency, round_no + 1, through - taken, modified_at, through
    FROM steps JOIN stamped s ON s.idagency IS NOT DISTINCT FROM steps.idagency
    WHERE taken < total AND place = least(total, taken + (total + 7) // 8)
)
SELECT idagency, round_no, rows_extracted, watermark,
       (SELECT count(DISTINCT [order_no]) FROM stamped s
        WHERE s.idagency IS NOT DISTINCT FROM steps.idagency AND modified_at <= watermark)
           AS table_rows
FROM steps WHERE round_no > 0
