"""End-to-end jobs for loading, cloning, recovering and compacting a feed's tables."""
