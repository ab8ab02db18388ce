"""DataFrame operators over flows, daily series, pairs and stored summaries."""
