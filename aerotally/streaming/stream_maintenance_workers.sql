SELECT * FROM {{sync_maintenance_workers}}
