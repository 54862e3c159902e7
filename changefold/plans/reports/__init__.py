"""Payment and company reports and models, computed from change history."""
