-- Oldest and youngest birthdates, ages in calendar years at 2025-01-01.
SELECT min(birthdate) AS oldest_birthdate, CAST(2025 - year(min(birthdate)) AS INTEGER) AS oldest_age,
       max(birthdate) AS youngest_birthdate, CAST(2025 - year(max(birthdate)) AS INTEGER) AS youngest_age
FROM dim_customers
