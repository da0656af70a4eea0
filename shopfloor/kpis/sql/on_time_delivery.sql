WITH newest AS (
    SELECT DISTINCT * FROM shipments
    WHERE (shipment_id, updated_at) IN (SELECT shipment_id, max(updated_at) FROM shipments GROUP BY 1)
)
SELECT customer_id, date_trunc('month', requested_date)::DATE AS month_start, count(*) AS total_shipments,
       count(*) FILTER (delivery_date <= requested_date) AS on_time_shipments,
       count(*) FILTER (delivery_date > requested_date) AS late_shipments,
       count(*) - count(delivery_date) AS undelivered_shipments,
       100 * on_time_shipments / total_shipments AS on_time_pct,
       100 * on_time_shipments >= 98 * total_shipments AS meets_target
FROM newest WHERE requested_date < DATE '2026-04-01' AND status <> 'Cancelled' GROUP BY 1, 2
