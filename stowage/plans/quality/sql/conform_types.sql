SELECT seq, idagency::VARCHAR AS idagency, order_no::VARCHAR AS order_no, vin, kms::VARCHAR AS kms,
       km::VARCHAR AS km, order_date, labor_hours::VARCHAR AS labor_hours,
       try_cast(round(total, 4) AS DECIMAL(18, 4)) AS total, modified_at
FROM dms_services
