"""Aircraft types, utilization and daily rotations."""
