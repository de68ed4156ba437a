"""Posts and comments: loading exports and counting hashtags and engagement in event time."""
