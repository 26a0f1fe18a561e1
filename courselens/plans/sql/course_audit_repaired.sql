SELECT a.* REPLACE (
    shares_content_repaired AS shares_content,
    bad_description_repaired AS bad_description,
    bad_duration_repaired AS bad_duration,
    bad_segments_repaired AS bad_segments,
    duplicate_name_repaired AS duplicate_name
)
FROM course_audit a
JOIN shared_content_check USING (channel_id)
JOIN description_check USING (channel_id)
JOIN duration_check USING (channel_id)
JOIN segment_check USING (channel_id)
JOIN duplicate_name_check USING (channel_id)
