"""DataFrame operators over typed roll and address relations."""
