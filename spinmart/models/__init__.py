"""Machine learning jobs on warehouse data: recommendations, scores, segments and forecasts."""
