-- Tracker servers and the trackers whose code they contain.
SELECT DISTINCT s.server_id, t.tracker FROM (SELECT DISTINCT server_id FROM live_tracker_stat) s
JOIN trackers t ON contains(s.server_id, t.server_code)
