SELECT * FROM service_requests WHERE resolution_dt IS NULL
