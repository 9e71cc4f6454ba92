-- Expected result of strip_delimiters, in DuckDB SQL over the lab tables registered as views.
SELECT user_id, translate(name, ',' || chr(9), '') AS name, translate(email, ',' || chr(9), '') AS email,
       translate(signup_date, ',' || chr(9), '') AS signup_date
FROM researchers
