"""Reports on customers, revenue, baskets and review sentiment."""
