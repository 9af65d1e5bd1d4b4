"""The customer behaviour metric: spend, review score and review count by date."""
