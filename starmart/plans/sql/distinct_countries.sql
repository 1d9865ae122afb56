-- Distinct customer countries; spellings differing only in case or trailing spaces count once.
SELECT min(country) AS country FROM dim_customers GROUP BY upper(rtrim(country))
