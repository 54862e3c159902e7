"""DataFrame-to-DataFrame operators on change feeds, generic over the declared entity."""
