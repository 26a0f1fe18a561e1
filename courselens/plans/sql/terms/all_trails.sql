-- Every trail, whoever owns it.
SELECT DISTINCT channel_id FROM placed WHERE is_trail AND channel_id IS NOT NULL
