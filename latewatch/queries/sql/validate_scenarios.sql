-- uses: checked_requests
SELECT scenario_id, problem, promised_lead_days, purchase_hour, is_holiday, day_of_week, month_name,
       customer_zip, seller_zip, city_key
FROM checked_requests
