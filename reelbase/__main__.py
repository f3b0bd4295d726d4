from reelbase.cli import main

main()
