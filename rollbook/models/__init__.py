"""Models trained on the voter roll and voting history."""
