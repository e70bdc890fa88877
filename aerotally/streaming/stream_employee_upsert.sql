SELECT * FROM {{upsert_employees}}
