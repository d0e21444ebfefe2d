"""Cloud usage reports: daily, quarterly, yearly and ad hoc."""
