-- The six categories as text, never null, with unshared places and devices masked.
SELECT masked.*, coalesce(gender::VARCHAR, '-1') AS gender, coalesce(age::VARCHAR, '-1') AS age
FROM {{mask_unshared_categories}} AS masked JOIN user_profiles USING (pid)
