WITH merged AS (
    SELECT * REPLACE (kms::VARCHAR AS kms, km::VARCHAR AS km), coalesce(km, kms)::VARCHAR AS kept_kms,
           coalesce(service_to_performe, servicer_to_perform, servicer_to_performm,
                    servicer_to_performe, service_to_perform) AS kept_service
    FROM dms_services
)
SELECT idagency, source_column,
       if(source_column LIKE 'km%', 'kms', 'service_to_perform') AS warehouse_column,
       count(*) AS rows_filled, min(batch_no) AS first_batch, max(batch_no) AS last_batch,
       count(*) FILTER (cell <> if(source_column LIKE 'km%', kept_kms, kept_service))
           AS rows_overridden
FROM merged UNPIVOT (cell FOR source_column IN (
    service_to_perform, servicer_to_performe, servicer_to_performm, servicer_to_perform,
    service_to_performe, kms, km))
GROUP BY idagency, source_column
