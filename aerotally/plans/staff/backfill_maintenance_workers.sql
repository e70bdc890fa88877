SELECT *, false AS added FROM maintenance_workers
UNION ALL
SELECT *, true FROM {{unenrolled_workers}}
