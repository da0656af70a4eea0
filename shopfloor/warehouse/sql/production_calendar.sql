WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), days AS (
    SELECT DATE '2020-01-01' + n::INT AS full_date FROM range(3654) numbers(n)
)
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter, month(full_date)::INT AS month, day(full_date)::INT AS day_of_month,
       isodow(full_date)::INT AS day_of_week, week(full_date)::INT AS week_of_year, dayname(full_date) AS day_name,
       monthname(full_date) AS month_name, year(full_date)::INT AS fiscal_year,
       day_name IN ('Saturday', 'Sunday') AS is_weekend,
       strftime(full_date, '%m-%d') IN ('01-01', '07-04', '12-25') AS is_holiday,
       NOT (is_weekend OR is_holiday) AS is_working_day,
       (SELECT count(*) FROM current_orders WHERE actual_start::DATE = full_date) AS orders_started
FROM days
