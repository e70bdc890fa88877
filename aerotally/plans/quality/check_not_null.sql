SELECT line_id, column_name, target_table, batch_id FROM {{converted_values}} WHERE is_missing
