SELECT * EXCLUDE (started) FROM {tracked_runs}
