from loglens.cli import main

raise SystemExit(main())
