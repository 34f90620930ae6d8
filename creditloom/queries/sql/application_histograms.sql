WITH whole_numbers AS (
    SELECT 'target' AS series, target::BIGINT AS value, 1 AS unit FROM application_train
    UNION ALL
    SELECT 'days_employed', days_employed, 1 FROM application_train WHERE days_employed IS NOT NULL
    UNION ALL
    SELECT 'years_employed', -days_employed, 365
    FROM application_train WHERE days_employed <> 365243
), ranges AS (
    -- In twentieths, every edge is a whole number.
    SELECT series, unit, 10 * unit * (min(value) = max(value))::INT AS widening,
        20 * min(value) - widening AS low, 20 * max(value) + widening AS high
    FROM whole_numbers GROUP BY series, unit
), bins AS (
    SELECT series, bin::INT AS bin, low + (high - low) // 10 * (bin - 1) AS bin_low,
        low + (high - low) // 10 * bin AS bin_high
    FROM ranges, generate_series(1, 10) AS numbers(bin)
)
SELECT series, bin, bin_low / 20 / unit AS low_edge, bin_high / 20 / unit AS high_edge,
    count(*) FILTER (20 * value >= bin_low AND (20 * value < bin_high OR bin = 10)) AS value_count
FROM bins JOIN whole_numbers USING (series)
GROUP BY ALL
