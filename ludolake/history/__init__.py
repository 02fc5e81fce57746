"""History that a daily full reload does not retain: past snapshots, game versions and changes."""
