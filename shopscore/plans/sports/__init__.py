"""Cricket statistics from landed feed, scorecard, career and roster documents."""
