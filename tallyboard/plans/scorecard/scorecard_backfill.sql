SELECT * EXCLUDE (ytd_value, pace) FROM network_scorecards
