"""DataFrame -> DataFrame operators of the news-mood and chart workload."""
