-- Expected result of parse_signup_dates, in DuckDB SQL over the lab tables registered as views.
SELECT user_id, signup_date AS signup_text,
       CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_STRPTIME(trim(signup_date), '%Y-%m-%d')
            WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_STRPTIME(replace(trim(signup_date), 'T', ' '), '%Y-%m-%d %H:%M:%S')
       END AS signup_date
FROM researchers
