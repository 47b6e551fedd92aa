"""Jobs that check, profile and reconcile the warehouse's data."""
