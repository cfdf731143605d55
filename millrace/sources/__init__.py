"""Sources for messages, change events and documents."""
