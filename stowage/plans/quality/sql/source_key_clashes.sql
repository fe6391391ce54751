SELECT g.id AS group_id, order_no, count(DISTINCT a.id) AS agencies, count(DISTINCT c.id) AS companies,
       count(*) AS source_rows, last(a.id ORDER BY c.id, a.id) AS winning_agency_id
FROM dms_services
JOIN agency a ON a.id = idagency
JOIN company c ON c.id = a.company_id
JOIN client_group g ON g.id = c.group_id
GROUP BY g.id, order_no HAVING agencies > 1
