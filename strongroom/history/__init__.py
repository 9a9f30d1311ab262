"""Change history derived from successive full snapshots of staging."""
