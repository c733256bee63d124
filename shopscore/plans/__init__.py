"""Named queries: retail dashboards, cricket statistics and table jobs."""
