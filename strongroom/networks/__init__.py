"""Graph analyses of migration between locations, episode co-appearances and duplicate entities."""
