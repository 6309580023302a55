-- uses: categorical_inputs
WITH counts AS (
    SELECT input_no, feature, value, count(*) AS n FROM categorical_inputs WHERE split = 'train' GROUP BY ALL
), fills AS (
    SELECT feature, first(value ORDER BY n DESC, value) AS fill FROM counts WHERE value IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT input_no, feature, fill, coalesce(value, fill) AS category, sum(n)::BIGINT AS orders
    FROM counts JOIN fills USING (feature)
    GROUP BY ALL
)
SELECT feature, category, (row_number() OVER (ORDER BY input_no, category) - 1)::INT AS slot,
       feature || '_' || category AS encoded_name, orders, category = fill AS is_fill
FROM filled
