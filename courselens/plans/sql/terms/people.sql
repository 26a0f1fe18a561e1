-- Users with their full names.
SELECT *, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name
FROM users
