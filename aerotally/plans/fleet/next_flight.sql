SELECT * FROM {{upcoming_legs}} SEMI JOIN {{earliest_departure}} USING (plane, departs)
