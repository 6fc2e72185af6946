"""Decision support: score proposed actions, evaluate what-if scenarios and revalidate the supporting evidence."""
