WITH batches AS (
    SELECT idagency, batch_no, max(modified_at) AS latest FROM dms_services GROUP BY ALL
), judged AS (
    SELECT seq, batch_no, idagency, order_no, modified_at,
           (SELECT greatest(TIMESTAMP '1900-01-01', max(latest)) FROM batches b
            WHERE b.idagency IS NOT DISTINCT FROM s.idagency AND b.batch_no < s.batch_no)
               AS watermark,
           row_number() OVER (ORDER BY batch_no, seq) AS place
    FROM dms_services s
), placed AS (
    SELECT *, max(place) FILTER (modified_at >= watermark) OVER (PARTITION BY idagency, order_no)
                  AS last_extracted
    FROM judged
)
SELECT * EXCLUDE (place, last_extracted), if(modified_at IS NULL, 'no_stamp', 'late') AS reason,
       CASE WHEN last_extracted IS NULL THEN 'missing' WHEN last_extracted > place THEN 'superseded'
            ELSE 'stale' END AS effect
FROM placed WHERE modified_at IS NULL OR modified_at < watermark
