SELECT p.* EXCLUDE (icon_href), has_certificate, has_survey, survey_not_cloned, has_unpublished, last_publisher,
    shares_content, no_library_content, bad_description, bad_duration, bad_segments, no_cover, duplicate_name,
    stale_test_course
FROM course_profiles p
JOIN certificate_check USING (channel_id)
JOIN survey_check USING (channel_id)
JOIN publication_check USING (channel_id)
JOIN shared_content_check USING (channel_id)
JOIN library_content_check USING (channel_id)
JOIN description_check USING (channel_id)
JOIN duration_check USING (channel_id)
JOIN segment_check USING (channel_id)
JOIN cover_check USING (channel_id)
JOIN duplicate_name_check USING (channel_id)
JOIN stale_test_check USING (channel_id)
