SELECT seq, idagency, order_no, vin,
       coalesce(service_to_performe, servicer_to_perform, servicer_to_performm,
                servicer_to_performe, service_to_perform) AS service_to_perform,
       coalesce(km, kms) AS kms
FROM dms_services
