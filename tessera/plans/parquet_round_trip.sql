SELECT * FROM chart_events
