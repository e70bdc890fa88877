-- Each column is written "name type", then "?" if optional, "=default" and ">parent".
WITH layouts(target_table, columns) AS (VALUES
    ('airports', ['iata_code code3', 'name text50', 'street text50?', 'city text50?',
        'state text50?', 'postal_code text50?', 'country text50', 'lat latitude', 'lon longitude']),
    ('customer_accounts', ['f_name text50', 'l_name text50', 'email mail50',
        'phone_country_code small?', 'phone_subscriber_number big?']),
    ('planes', ['registration_number code50', 'manufacturer text50', 'model text50',
        'capacity small']),
    ('spares', ['nsn big', 'description text50', 'uom code10']),
    ('part_vendors', ['name text50', 'city text50', 'state text50?', 'postal_code text50?',
        'country text50']),
    ('employees', ['home_airport code3>airports', 'f_name text50', 'l_name text50',
        'start_dt date', 'job_code code1?']),
    ('flights', ['plane code50>planes', 'origin code3>airports', 'departure_dt_tm time',
        'departure_terminal text20?', 'departure_gate text20?', 'destination code3>airports',
        'arrival_dt_tm time', 'arrival_terminal text20?', 'arrival_gate text20?']),
    ('reservations', ['customer big>customer_accounts']),
    ('service_requests', ['plane code50>planes', 'priority tiny', 'maintenance_level tiny',
        'description text255', 'creation_dt date=20240601', 'resolution_dt date?']),
    ('tickets', ['flight big>flights', 'price money', 'f_name text50', 'l_name text50',
        'birth_dt date', 'reservation big?>reservations']),
    ('maintenance_workers', ['employee_id big>employees', 'maintenance_level tiny=1']),
    ('part_orders', ['part_nsn big>spares', 'vendor_id big>part_vendors',
        'service_request big>service_requests', 'qty int', 'total_price money']),
    ('licenses', ['pilot_id big>employees', 'manufacturer text50', 'model text50']),
    ('maintenance_tasks', ['maintenance_worker big>maintenance_workers',
        'service_request big>service_requests', 'description text255', 'tm_spent_in_minutes int']),
    ('flight_crew', ['crew_id big>employees', 'flight big>flights', 'pilot bit=0'])
)
SELECT target_table, value_no::INTEGER AS value_no,
       split_part(entry, ' ', 1) AS column_name,
       regexp_extract(entry, ' ([a-z]+)', 1) AS kind,
       try_cast(regexp_extract(entry, ' [a-z]+([0-9]+)', 1) AS INTEGER) AS max_length,
       contains(entry, '?') AS optional,
       nullif(split_part(entry, '=', 2), '') AS default_text,
       nullif(split_part(entry, '>', 2), '') AS parent_table
FROM (SELECT target_table, unnest(columns) AS entry, generate_subscripts(columns, 1) AS value_no
      FROM layouts)
