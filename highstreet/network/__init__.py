"""Graph analytics on the social network built from users' friend lists."""
