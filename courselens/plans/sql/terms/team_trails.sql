-- The ids of the team's trails.
SELECT DISTINCT channel_id FROM scoped_trails
