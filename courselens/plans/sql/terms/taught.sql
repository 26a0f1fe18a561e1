-- The teaching items of every channel.
SELECT DISTINCT channel_id, content_id FROM placed WHERE is_teaching AND has_content
