from spokehouse.cli import main

main()
