SELECT * FROM flights WHERE arrival_dt_tm BETWEEN '2023-06-01 12:00' AND '2024-06-01 12:00'
