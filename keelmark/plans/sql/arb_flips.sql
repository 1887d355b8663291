SELECT * EXCLUDE (previous_date) FROM stream_arb_flip_alerts
