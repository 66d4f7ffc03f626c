-- Each stored event once.
SELECT DISTINCT * FROM labelled_events
