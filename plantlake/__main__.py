from plantlake.cli import main

main()
