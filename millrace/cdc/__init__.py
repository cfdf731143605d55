"""Change data capture: producing, publishing, applying and auditing row changes."""
