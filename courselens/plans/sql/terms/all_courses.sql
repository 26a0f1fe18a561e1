-- Every course, whoever owns it.
SELECT DISTINCT channel_id FROM placed WHERE is_course AND channel_id IS NOT NULL
