"""Read-only analytics on the store and the news feed, implemented as DataFrame transformations."""
