"""Which faculty owns a person, project or research code."""
