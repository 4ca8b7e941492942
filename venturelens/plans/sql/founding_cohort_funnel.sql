-- Stage counts per founding-year cohort.
SELECT founded_year, CAST(count(*) AS BIGINT) AS companies,
       CAST(count(*) FILTER (WHERE seed > 0) AS BIGINT) AS seed_count,
       CAST(count(*) FILTER (WHERE round_a > 0) AS BIGINT) AS series_a_count,
       CAST(count(*) FILTER (WHERE round_b > 0) AS BIGINT) AS series_b_count,
       CAST(count(*) FILTER (WHERE round_c > 0) AS BIGINT) AS series_c_count,
       CAST(count(*) FILTER (WHERE round_d > 0) AS BIGINT) AS series_d_count
FROM startup_funding WHERE founded_year IS NOT NULL GROUP BY founded_year
