"""Reports for sizing, tuning and monitoring."""
