WITH parents AS MATERIALIZED (FROM {{lines_accepted_alone}}),
accepted AS (
    SELECT o.line_id, o.v, spare.v['uom'] AS uom, vendor.v['name'] AS vendor_name
    FROM {{converted_lines}} o
    LEFT JOIN parents spare ON spare.target_table = 'spares' AND spare.v['nsn'] = o.v['part_nsn']
    LEFT JOIN parents vendor
      ON vendor.target_table = 'part_vendors' AND vendor.new_id::VARCHAR = o.v['vendor_id']
    LEFT JOIN service_requests ON service_request_number::VARCHAR = o.v['service_request']
    WHERE o.target_table = 'part_orders'
    QUALIFY NOT bool_or(is_faulty OR spare.line_id IS NULL OR vendor.line_id IS NULL
                        OR service_request_number IS NULL) OVER (PARTITION BY batch_id)
)
SELECT (SELECT coalesce(max(p.order_id), 0) FROM part_orders p)
           + row_number() OVER (ORDER BY line_id) AS order_id,
       line_id, v['part_nsn']::BIGINT AS part_nsn, v['vendor_id']::BIGINT AS vendor_id,
       v['service_request']::BIGINT AS service_request, v['qty']::INTEGER AS qty,
       v['total_price']::DECIMAL(19, 4) AS total_price, uom, vendor_name
FROM accepted
